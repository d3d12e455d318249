-- uses: hourly_pattern_analysis
SELECT row_number() OVER (ORDER BY sum(fraud_count) DESC, hour_of_day)::INT AS hour_rank, hour_of_day,
       sum(fraud_count)::BIGINT AS laundering_count,
       if(hour_of_day BETWEEN 9 AND 16, 'business hours', 'OFF-HOURS') AS hour_label
FROM hourly_pattern_analysis
GROUP BY hour_of_day
QUALIFY hour_rank <= 5
