-- uses: current_units, list_floors
WITH running AS (
    SELECT ad_unit_id, experiment_name, u.bid_floors AS of_unit, e.bid_floors AS of_experiment
    FROM unit_experiments e JOIN current_units u ON id = ad_unit_id
    WHERE e.disabled IS NOT TRUE AND e.bid_floors IS NOT NULL
), unit_floors AS (
    SELECT ad_unit_id, country, cpm AS unit_cpm FROM running JOIN list_floors ON bid_floors = of_unit
), experiment_floors AS (
    SELECT ad_unit_id, country, cpm AS experiment_cpm FROM running JOIN list_floors ON bid_floors = of_experiment
)
SELECT ad_unit_id, country, experiment_name, unit_cpm, experiment_cpm,
       CASE WHEN unit_cpm > 0 THEN experiment_cpm / unit_cpm END AS ratio
FROM unit_floors FULL JOIN experiment_floors USING (ad_unit_id, country) JOIN running USING (ad_unit_id)
WHERE unit_cpm IS DISTINCT FROM experiment_cpm
