-- uses: object_elements, raw_records
WITH findings AS (
    SELECT obj_key, list_distinct(flatten(list(fields))) AS fields,
           bool_or(len(list_filter(texts, lambda t: t <> 'NaN' AND NOT (
               regexp_full_match(t, '[-+.0-9eE]+') AND coalesce(isfinite(try_cast(t AS DOUBLE)), false)
           ))) > 0) AS bad_price
    FROM raw_records
    GROUP BY obj_key
), checked AS (
    SELECT obj_key, elements, bad_price,
           list_filter(['user.country', 'p10', 'p20', 'p30', 'p40', 'p50', 'p60', 'p70', 'p80', 'p90'],
                       lambda f: NOT list_contains(coalesce(fields, []), f)) AS missing
    FROM object_elements LEFT JOIN findings USING (obj_key)
    WHERE is_snapshot
)
SELECT obj_key,
       CASE WHEN elements IS NULL THEN 'MALFORMED'
            WHEN len(missing) > 0 THEN 'MISSING_FIELD'
            WHEN bad_price THEN 'BAD_PRICE'
            ELSE 'OK' END AS verdict,
       len(elements) AS record_count,
       CASE WHEN verdict = 'MISSING_FIELD' THEN array_to_string(missing, ',') END AS missing_fields
FROM checked
