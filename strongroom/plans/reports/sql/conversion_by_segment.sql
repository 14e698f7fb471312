-- uses: staged_facts
WITH profiles AS (
    SELECT DISTINCT ON (id) id AS user_id, country,
        if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::INTEGER AS age_band
    FROM stg_users ORDER BY batch_dt DESC, country DESC NULLS LAST, age DESC NULLS LAST
)
SELECT ['country_age', 'country', 'age', 'total'][grouping(country, age_band) + 1] AS breakdown,
    country, age_band, count(*) AS added_users, count(*) FILTER (wrote) AS writers,
    (2000 * writers + added_users) // (2 * added_users) / 10 AS conversion
FROM profiles JOIN (SELECT DISTINCT user_id, wrote FROM members WHERE added) USING (user_id)
GROUP BY CUBE (country, age_band) HAVING added_users > 0
