-- uses: labelled_rule_flags
SELECT * EXCLUDE is_positive FROM labelled_rule_flags
