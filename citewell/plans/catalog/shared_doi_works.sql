SELECT id, translate(regexp_extract(doi, '(?s)(10\..*?) *$', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS doi_key,
       count(*) OVER (PARTITION BY doi_key) AS group_size,
       first_value(id) OVER (PARTITION BY doi_key ORDER BY indexed_at, id) AS first_id
FROM works
WHERE contains(doi, '10.')
QUALIFY group_size >= 2
