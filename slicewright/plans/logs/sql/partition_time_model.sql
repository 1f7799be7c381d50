WITH {{completed_runs}}
SELECT file_format, count(*) AS n_runs, regr_slope(t, b / 1048576) AS ms_per_mib,
       regr_intercept(t, b / 1048576) AS fixed_ms, if(min(t) < max(t), regr_r2(t, b / 1048576), NULL) AS r2,
       fixed_ms + 4096 * ms_per_mib AS predicted_ms_4gib
FROM runs WHERE t > 0 GROUP BY file_format HAVING count(DISTINCT b) >= 2
