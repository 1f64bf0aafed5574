SELECT code, CAST(count(DISTINCT name) AS INT) AS n_names, list_sort(list(DISTINCT name)) AS names
FROM code_listings WHERE name IS NOT NULL GROUP BY code HAVING count(DISTINCT name) >= 2
