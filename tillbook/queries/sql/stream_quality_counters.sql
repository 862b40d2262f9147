SELECT received_on, sum(COLUMNS('rows'))::BIGINT
FROM {{raw_feed|typed|judged|counted}}
GROUP BY received_on
