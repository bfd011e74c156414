-- uses: sound_records
WITH records AS (
    SELECT *, list_filter(prices, lambda p: p IS NOT NULL AND kept) AS present,
           country_lower IN (SELECT country FROM country_codes) AS known
    FROM sound_records
)
SELECT obj_key, count(*) AS record_count, count(*) FILTER (NOT kept) AS dropped,
       count(*) FILTER (kept AND NOT known) AS unknown_country,
       count(DISTINCT country) FILTER (kept) AS countries,
       countries - count(DISTINCT country_lower) FILTER (kept) AS case_clashes,
       sum(if(kept, 9 - len(present), 0))::BIGINT AS null_prices,
       sum(len(list_filter(present, lambda p: p <= 0)))::BIGINT AS nonpositive_prices,
       sum(len(list_filter(present, lambda p: p * 1000 > 500)))::BIGINT AS capped_prices,
       count(*) FILTER (present <> list_sort(present)) AS falling_records
FROM records
GROUP BY obj_key
