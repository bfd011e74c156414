-- uses: distinct_requests
WITH users AS (
    SELECT ad_unit_id, user_id, string_agg(DISTINCT test_group) AS arm, sum(earned) AS total
    FROM distinct_requests
    WHERE user_id IS NOT NULL AND test_group IN ('control', 'test')
    GROUP BY ALL
)
SELECT ad_unit_id, count(*) FILTER (arm = 'control') AS control_users, count(*) FILTER (arm = 'test') AS test_users,
       count(*) FILTER (contains(arm, ',')) AS mixed_users,
       avg(total) FILTER (arm = 'control') AS control_mean, avg(total) FILTER (arm = 'test') AS test_mean,
       test_mean / nullif(control_mean, 0) AS lift_ratio,
       sqrt(var_samp(total) FILTER (arm = 'control') / control_users
            + var_samp(total) FILTER (arm = 'test') / test_users) AS std_error
FROM unit_experiments LEFT JOIN users USING (ad_unit_id)
GROUP BY ad_unit_id
