-- uses: labelled_rule_flags
SELECT rule_name,
       count(*) FILTER (flag = 1 AND is_positive) AS true_positives,
       count(*) FILTER (flag = 1 AND NOT is_positive) AS false_positives,
       count(*) FILTER (flag = 0 AND is_positive) AS false_negatives,
       count(*) FILTER (flag = 0 AND NOT is_positive) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (SELECT unnest(['rule1_flag', 'rule2_flag', 'rule3_flag', 'rule_flag']) AS rule_name)
LEFT JOIN (FROM labelled_rule_flags UNPIVOT (flag FOR rule_name IN (COLUMNS('^rule')))) USING (rule_name)
GROUP BY 1
