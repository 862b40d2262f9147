SELECT coalesce(sum(COLUMNS('rows')), 0)::BIGINT FROM {{raw_feed|typed|judged|counted}}
