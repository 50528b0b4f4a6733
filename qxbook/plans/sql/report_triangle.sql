WITH $developing_claims, $triangle
SELECT * FROM triangle
