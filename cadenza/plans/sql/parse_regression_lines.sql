WITH nb AS (SELECT line_id, line, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^ +| +$', '', 'g')) AS f FROM regression_lines WHERE line <> ''), chk AS (SELECT *, CASE WHEN len(f) <> 9 THEN 'width' WHEN len(list_filter(f, lambda x: x <> '' AND NOT regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) > 0 THEN 'number' END AS reason FROM nb), pts AS (SELECT line_id, f, list_transform(f, lambda x: CASE WHEN x = '' THEN 0.0 ELSE CAST(x AS DOUBLE) END) AS v FROM chk WHERE reason IS NULL)
SELECT line_id, v[9] AS label, v[1:8] AS features FROM pts
