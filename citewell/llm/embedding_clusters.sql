WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids AS (
    SELECT 0 AS step, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster, point AS centroid
    FROM points
    QUALIFY cluster < 16
    UNION ALL
    SELECT step + 1, cluster,
           list_transform(centroid, lambda old, axis: coalesce(
               floor(list_sum(list_transform(members, lambda member: member[axis])) / len(members))::BIGINT, old))
    FROM (
        SELECT step, cluster, centroid, list(point) FILTER (place = 1) AS members
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum(list_transform(point, lambda x, axis: (x - centroid[axis]) * (x - centroid[axis]))),
                         cluster) AS place
            FROM centroids, points
            WHERE step < 3)
        GROUP BY step, cluster, centroid)
), assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum(list_transform(point, lambda x, axis: (x - centroid[axis]) * (x - centroid[axis])))::BIGINT
               AS distance
    FROM centroids, points
    WHERE step = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
