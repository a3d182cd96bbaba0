SELECT DISTINCT citing, cited
FROM (SELECT id AS citing, unnest(referenced_works) AS cited FROM works)
WHERE cited <> citing AND cited IN (SELECT id FROM works)
