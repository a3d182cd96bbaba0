SELECT execution_date, article, book_chapter, dataset, preprint, dissertation, book, review, paratext,
       list_sum([*COLUMNS(* EXCLUDE (execution_date, article, book_chapter, dataset, preprint,
                                     dissertation, book, review, paratext))])::BIGINT AS others
FROM @snapshot_type_job
