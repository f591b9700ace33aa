WITH p AS (SELECT DISTINCT user_name u, query_term t FROM page_views WHERE coalesce(user_name, '') <> '' AND coalesce(query_term, '') <> ''),
n AS (SELECT t, count(*) n FROM p GROUP BY t),
b AS (SELECT x.t, y.t o, count(*) c FROM p x JOIN p y ON x.u = y.u AND x.t <> y.t GROUP BY ALL HAVING count(*) > 1),
s AS (SELECT b.t, o, c, c / (x.n + y.n - c) AS sim FROM b JOIN n x ON x.t = b.t JOIN n y ON y.t = o)
SELECT t AS query_term, o AS related_term, c AS shared_users, sim AS similarity FROM s
QUALIFY row_number() OVER (PARTITION BY t ORDER BY sim DESC, o) = 1
