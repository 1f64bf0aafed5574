WITH {screen_base}
SELECT * FROM passing ORDER BY code LIMIT 300
