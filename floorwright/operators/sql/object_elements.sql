-- Every object with its elements, which are null unless the body is one JSON array of objects.
SELECT * EXCLUDE (parsed),
       contains(obj_key, '/uploads/') AS is_upload,
       ends_with(obj_key, '.json') AND NOT is_upload AS is_snapshot,
       CASE WHEN len(list_filter(parsed, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0 THEN parsed END AS elements
FROM (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS parsed
    FROM store_objects
)
