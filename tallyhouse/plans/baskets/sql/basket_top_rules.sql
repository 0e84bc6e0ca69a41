-- uses: association_rules
SELECT row_number() OVER (ORDER BY confidence DESC, antecedents, consequents)::INT AS rule_rank,
       antecedents, consequents, support, confidence, lift
FROM association_rules
QUALIFY rule_rank <= 10
