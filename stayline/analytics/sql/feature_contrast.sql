SELECT
    feature,
    count(value) FILTER (is_readmitted) AS n_readmitted,
    avg(value) FILTER (is_readmitted) AS mean_readmitted,
    stddev_samp(value) FILTER (is_readmitted) AS sd_readmitted,
    count(value) FILTER (NOT is_readmitted) AS n_other,
    avg(value) FILTER (NOT is_readmitted) AS mean_other,
    stddev_samp(value) FILTER (NOT is_readmitted) AS sd_other,
    (mean_readmitted - mean_other) / nullif(sqrt((sd_readmitted ^ 2 + sd_other ^ 2) / 2), 0)
        AS std_difference
FROM unnest([
    'dx_count', 'avg_heart_rate_final_24h', 'var_heart_rate_final_24h',
    'avg_spo2_final_24h', 'var_spo2_final_24h', 'min_spo2_final_24h'
]) features (feature)
LEFT JOIN ${feature_values} USING (feature)
GROUP BY feature
