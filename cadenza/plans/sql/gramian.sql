SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, sum(factors[i + 1] * factors[j + 1]) AS value
FROM user_start_factors, range(40) a(i), range(40) b(j) GROUP BY i, j
