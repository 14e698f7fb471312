-- uses: staged_facts
SELECT *, rank() OVER (ORDER BY group_conversion DESC NULLS LAST) AS conversion_rank
FROM conversions
