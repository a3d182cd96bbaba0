WITH paths AS (
    SELECT [coalesce(primary_topic.domain.display_name, 'unknown'),
            coalesce(primary_topic.field.display_name, 'unknown'),
            coalesce(primary_topic.subfield.display_name, 'unknown')] AS names,
           is_oa, unnest(range(4))::INT AS depth
    FROM works
), nodes AS (
    SELECT depth, names[1:depth] AS path, count(*) AS works, count(*) FILTER (is_oa) AS oa_works
    FROM paths GROUP BY ALL
)
SELECT node.depth, coalesce(node.path[1], '') AS domain, coalesce(node.path[2], '') AS field,
       coalesce(node.path[3], '') AS subfield, node.works, node.oa_works,
       node.works / parent.works AS share_of_parent
FROM nodes AS node JOIN nodes AS parent ON parent.path = node.path[1:node.depth - 1]
WHERE node.depth > 0
UNION ALL
SELECT 0, '', '', '', count(*), count(*) FILTER (is_oa), 1 FROM works
