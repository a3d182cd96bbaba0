SELECT execution_date,
       count(*) FILTER (kind = 'article') AS "article",
       count(*) FILTER (kind = 'book_chapter') AS "book_chapter",
       count(*) FILTER (kind = 'dataset') AS "dataset",
       count(*) FILTER (kind = 'preprint') AS "preprint",
       count(*) FILTER (kind = 'dissertation') AS "dissertation",
       count(*) FILTER (kind = 'book') AS "book",
       count(*) FILTER (kind = 'review') AS "review",
       count(*) FILTER (kind = 'paratext') AS "paratext",
       count(*) FILTER (kind = 'other') AS "other",
       count(*) FILTER (kind = 'libguides') AS "libguides",
       count(*) FILTER (kind = 'letter') AS "letter",
       count(*) FILTER (kind = 'reference_entry') AS "reference_entry",
       count(*) FILTER (kind = 'report') AS "report",
       count(*) FILTER (kind = 'peer_review') AS "peer_review",
       count(*) FILTER (kind = 'editorial') AS "editorial",
       count(*) FILTER (kind = 'erratum') AS "erratum",
       count(*) FILTER (kind = 'standard') AS "standard",
       count(*) FILTER (kind = 'grant') AS "grant",
       count(*) FILTER (kind = 'supplementary_materials') AS "supplementary_materials",
       count(*) FILTER (kind = 'retraction') AS "retraction",
       count(*) FILTER (kind = 'book_section') AS "book_section",
       count(*) FILTER (kind = 'database') AS "database",
       count(*) FILTER (kind = 'software') AS "software",
       count(*) FILTER (kind = 'report_component') AS "report_component"
FROM @first_seen_works
GROUP BY ALL
