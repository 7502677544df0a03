"""DuckDB SQL for the exact embedding queries, using brute-force pairwise comparison."""

from keelwatch.plans.defaults import EMBEDDING_DIMENSION
from keelwatch.plans.fragments_sql import NOW, json_string, json_field

_VECTOR_CTES = f"""
    vectors AS (
        SELECT vector_id, model_name, operation, batch_id, embedding::DOUBLE[] AS v,
               {json_string(json_field("features", "category"))} AS category,
               {json_string(json_field("features", "item"))} AS item
        FROM embedding_log
        WHERE len(embedding) = {EMBEDDING_DIMENSION} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
          AND len(list_filter(embedding, lambda x: isfinite(x))) = {EMBEDDING_DIMENSION}
    ),
    searches AS (SELECT * FROM vectors WHERE operation = 'search'),
    stored AS (SELECT * FROM vectors WHERE operation = 'put')
"""
_COSINE_DISTANCE = "2 - 2 * list_cosine_similarity(q.v, c.v)"
_PAIR_COLUMNS = "q.vector_id AS query_id, c.vector_id AS neighbour_id"


def _top_k_neighbours(pairs: str, k: int, partition_by: str = "query_id") -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY round(distance, 9) + 0.0, neighbour_id)::INT AS rank
    FROM {pairs} QUALIFY rank <= {k}
    """


KNN_EXACT = f"""
WITH {_VECTOR_CTES},
pairs AS (
    SELECT {_PAIR_COLUMNS}, unnest(['cosine', 'euclidean', 'dot_product']) AS metric,
           unnest([{_COSINE_DISTANCE}, list_distance(q.v, c.v) ** 2, -list_inner_product(q.v, c.v)]) AS distance
    FROM searches q, stored c
)
{_top_k_neighbours("pairs", 10, "query_id, metric")}
"""

KNN_FILTERED = f"""
WITH {_VECTOR_CTES},
pairs AS (SELECT {_PAIR_COLUMNS}, {_COSINE_DISTANCE} AS distance FROM searches q JOIN stored c USING (model_name, category))
{_top_k_neighbours("pairs", 10)}
"""

EMBEDDING_DRIFT = f"""
WITH {_VECTOR_CTES},
pairs AS (SELECT {_PAIR_COLUMNS}, model_name, {_COSINE_DISTANCE} AS distance FROM searches q JOIN stored c USING (model_name))
SELECT query_id AS vector_id, model_name, neighbour_id AS nearest_id, distance AS drift_score
FROM ({_top_k_neighbours("pairs", 1)}) WHERE round(distance, 9) > 0.8
"""

SEMANTIC_SEARCH = f"""
WITH counts AS (
    SELECT is_query, id, left(md5(lower(token)), 2) AS place, count(*) AS n
    FROM (
        SELECT is_query, id, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS token
        FROM (SELECT true AS is_query, item_id AS id, text FROM benchmark
              UNION ALL SELECT false, doc_id, text FROM documents WHERE lang = 'en')
    )
    GROUP BY ALL
),
units AS (SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY is_query, id)) AS x FROM counts),
products AS (
    SELECT q.id AS query_id, c.id AS neighbour_id, sum(q.x * c.x) AS cosine
    FROM units q JOIN units c USING (place) WHERE q.is_query AND NOT c.is_query GROUP BY ALL
),
pairs AS (
    SELECT query_id, neighbour_id, 2 - 2 * coalesce(cosine, 0) AS distance
    FROM (SELECT DISTINCT id AS query_id FROM units WHERE is_query)
    CROSS JOIN (SELECT DISTINCT id AS neighbour_id FROM units WHERE NOT is_query)
    LEFT JOIN products USING (query_id, neighbour_id)
)
SELECT query_id AS item_id, rank, neighbour_id AS doc_id, distance FROM ({_top_k_neighbours("pairs", 10)})
"""

CONTRASTIVE_LOSS = f"""
WITH {_VECTOR_CTES},
pairs AS (
    SELECT batch_id, q.vector_id, exp(list_cosine_similarity(q.v, c.v) / 0.07) AS affinity,
           q.vector_id <> c.vector_id AS is_other, q.category = c.category AS same_category,
                  q.item = c.item AS same_item
    FROM stored q JOIN stored c USING (batch_id)
),
losses AS (
    SELECT batch_id, -ln(sum(affinity) FILTER (is_other AND same_category) / sum(affinity)) AS by_label,
           -ln(sum(affinity) FILTER (is_other AND same_item) / sum(affinity) FILTER (is_other)) AS by_view
    FROM pairs GROUP BY batch_id, vector_id
)
SELECT batch_id, count(*) AS num_vectors, avg(by_label) AS info_nce, avg(by_view) AS paired_loss
FROM losses GROUP BY batch_id
"""

EMBEDDING_CLEANUP = f"""
SELECT model_name, count(*) FILTER (NOT stays) AS removed, count(*) FILTER (stays) AS kept,
       min(size) FILTER (stays) AS min_dimension, max(size) FILTER (stays) AS max_dimension,
       min(logged_at) FILTER (stays) AS oldest_kept
FROM (SELECT *, len(embedding)::INT AS size, logged_at >= {NOW} - INTERVAL 30 DAY AS stays FROM embedding_log)
WHERE operation = 'put' AND embedding IS NOT NULL GROUP BY model_name
"""
