-- The records of sound snapshots, with their nine prices in dollars and in capped CPM.
-- DuckDB maps case letter by letter, so the letter whose lower case is longer is spelled out.
-- uses: raw_records, snapshot_validation
SELECT obj_key, row_pos, country, lower(replace(country, 'İ', 'i̇')) AS country_lower,
       coalesce(regexp_matches(country, '[^\pZ\t-\r\x{85}\x{1c}-\x{1f}]'), false) AS kept,
       list_transform(texts, lambda t: try_cast(nullif(t, 'NaN') AS DOUBLE)) AS prices,
       list_transform(prices, lambda p: CASE WHEN p * 1000 > 500 THEN 400 ELSE p * 1000 END) AS cpms,
       prices[5] AS p50
FROM raw_records JOIN snapshot_validation USING (obj_key)
WHERE verdict = 'OK'
