SELECT *, format('{:,}', works) AS works_text,
       100 * works / nullif(sum(works) OVER (), 0) AS share_pct,
       printf('%.1f%%', round_even(1000 * works / nullif(sum(works) OVER (), 0), 0) / 10) AS share_text
FROM (
    SELECT unnest(['Article', 'Book Chapter', 'Dataset', 'Preprint', 'Dissertation', 'Book',
                   'Review', 'Paratext', 'Others']) AS label,
           unnest(range(1, 10))::INT AS position, execution_date,
           unnest([*COLUMNS(* EXCLUDE execution_date)]) AS works
    FROM (SELECT * FROM @publish_types ORDER BY execution_date DESC LIMIT 1)
)
