"""DuckDB reference queries for the token and attention reports."""


def _tokenize_sql(text_col: str) -> str:
    return rf"regexp_extract_all(coalesce({text_col}, ''), '[^ \t\r\n]+')"


def _weight_matrix_sql(model: str, tensor: str) -> str:
    return f"(SELECT list(weights ORDER BY row_no) FROM net_weights WHERE model = '{model}' AND tensor = '{tensor}')"


def _qkv_projection_sql(source: str, ids_col: str) -> str:
    """Build SQL for the embedding, position-encoded embedding, query, key and value of each token in ``ids_col``."""
    return f"""
    SELECT phrase_id, position, token_id, next_id, embedding, encoding,
        list_transform(wq, lambda w: list_dot_product(w, encoding)) AS q,
        list_transform(wk, lambda w: list_dot_product(w, encoding)) AS k,
        list_transform(wv, lambda w: list_dot_product(w, encoding)) AS v
    FROM (
        SELECT phrase_id, position, token_id, next_id, weights AS embedding,
            list_transform(weights, lambda x, i: x + if(i % 2 = 1,
                sin(position / 10000 ** ((i - 1) / 8)), cos(position / 10000 ** ((i - 2) / 8)))) AS encoding,
            {_weight_matrix_sql("decoder", "query")} AS wq, {_weight_matrix_sql("decoder", "key")} AS wk, {_weight_matrix_sql("decoder", "value")} AS wv
        FROM (
            SELECT phrase_id, generate_subscripts({ids_col}, 1)::INTEGER - 1 AS position, unnest({ids_col}) AS token_id,
                unnest({ids_col}[2:]) AS next_id
            FROM {source}
        ) JOIN net_weights ON model = 'decoder' AND tensor = 'embed' AND row_no = token_id
    )
    """


def _attention_sql(queries_sql: str, keys_sql: str, mask_condition: str) -> str:
    return f"""
    SELECT phrase_id, position, any_value(next_id) AS next_id, any_value(encoding) AS encoding,
        max(share) AS top_weight, max(share) FILTER (position = other) AS self_weight,
        [{", ".join(f"sum(share * v[{dim}])" for dim in range(1, 9))}] AS attention
    FROM (
        SELECT a.phrase_id, a.position, a.next_id, a.encoding, b.position AS other, b.v,
            exp(list_dot_product(a.q, b.k) / sqrt(8)) AS weight,
            weight / sum(weight) OVER (PARTITION BY a.phrase_id, a.position) AS share
        FROM ({queries_sql}) AS a JOIN ({keys_sql}) AS b ON a.phrase_id = b.phrase_id AND {mask_condition}
    )
    GROUP BY phrase_id, position
    """


_PHRASES_CTE = f"""
WITH words AS (
    SELECT list(row_name ORDER BY row_no) AS known FROM net_weights WHERE model = 'decoder' AND tensor = 'embed'
), encoded AS (
    SELECT phrase_id,
        list_transform({_tokenize_sql("prompt")}, lambda t: coalesce(list_position(known, t) - 1, 1)) AS prompt,
        list_transform({_tokenize_sql("answer")}, lambda t: coalesce(list_position(known, t) - 1, 1)) AS answer
    FROM (SELECT *, (SELECT known FROM words) AS known FROM phrases)
), answered AS (
    SELECT *, prompt || [0] || answer || [0] AS ids FROM encoded WHERE len(prompt) > 0 AND len(answer) > 0
), pairs AS (
    SELECT phrase_id, generate_subscripts(ids[2:], 1)::INTEGER - 1 AS position, unnest(ids[:-2]) AS token_id,
        unnest(ids[2:]) AS next_id
    FROM answered
)"""

_PROMPT_TOKENS = _qkv_projection_sql("encoded", "prompt")
_SEQUENCE_TOKENS = _qkv_projection_sql("answered", "ids")
_CAUSAL_MASK = "b.position <= a.position"

VOCABULARY = f"""
SELECT token,
    row_number() OVER (ORDER BY token <> '<EOS>', token <> '<UNK>', occurrences DESC, token) - 1 AS token_id,
    occurrences
FROM (
    SELECT token, sum(n)::BIGINT AS occurrences
    FROM (SELECT unnest({_tokenize_sql("text")}) AS token, 1 AS n FROM documents UNION ALL VALUES ('<EOS>', 0), ('<UNK>', 0))
    GROUP BY token
)
"""

DOCUMENT_TOKEN_IDS = f"""
SELECT doc_id, position, token_id
FROM (
    SELECT doc_id, generate_subscripts(tokens, 1)::INTEGER - 1 AS position, unnest(tokens) AS token
    FROM (SELECT doc_id, {_tokenize_sql("text")} AS tokens FROM documents)
) JOIN ({VOCABULARY}) USING (token)
"""

NEXT_TOKEN_PAIRS = f"""{_PHRASES_CTE}
SELECT phrase_id, position, (SELECT known FROM words)[token_id + 1] AS token, token_id, next_id FROM pairs
"""

NEXT_TOKEN_PROBS = f"""{_PHRASES_CTE}, chances AS (
    SELECT a.row_no AS token_id, b.row_no AS next_id, exp(list_dot_product(a.weights, b.weights)) AS weight,
        weight / sum(weight) OVER (PARTITION BY a.row_no) AS probability
    FROM net_weights AS a JOIN net_weights AS b USING (model)
    WHERE model = 'embedding' AND a.tensor = 'embed' AND b.tensor = 'output'
)
SELECT token_id, next_id, occurrences, probability, -ln(probability) AS loss,
    sum(loss * occurrences) OVER () / sum(occurrences) OVER () AS mean_loss
FROM (SELECT token_id, next_id, count(*) AS occurrences FROM pairs GROUP BY ALL) JOIN chances USING (token_id, next_id)
"""

POSITION_ENCODED_EMBEDDINGS = f"""{_PHRASES_CTE}
SELECT phrase_id, position, token_id, embedding, encoding FROM ({_PROMPT_TOKENS})
"""

MASKED_ATTENTION = f"""{_PHRASES_CTE}
SELECT phrase_id, position, self_weight, attention FROM ({_attention_sql(_PROMPT_TOKENS, _PROMPT_TOKENS, _CAUSAL_MASK)})
"""

CROSS_ATTENTION = f"""{_PHRASES_CTE}
SELECT phrase_id, position, top_weight, attention
FROM ({_attention_sql(_qkv_projection_sql("answered", "answer"), _PROMPT_TOKENS, "TRUE")})
"""

_LOGITS_CTE = f"""{_PHRASES_CTE}, hidden AS (
    SELECT phrase_id, position, next_id,
        list_transform(list_zip(encoding, attention), lambda pair: pair[1] + pair[2]) AS state,
        {_weight_matrix_sql("decoder", "output")} AS outputs, {_weight_matrix_sql("decoder", "bias")} AS biases
    FROM ({_attention_sql(_SEQUENCE_TOKENS, _SEQUENCE_TOKENS, _CAUSAL_MASK)}) WHERE next_id IS NOT NULL
), scored AS (
    SELECT *, ln(list_sum(list_transform(logits, lambda z: exp(z)))) AS normaliser
    FROM (
        SELECT *, list_transform(outputs, lambda w, i: list_dot_product(w, state) + biases[i][1]) AS logits FROM hidden
    )
)"""

DECODER_LOSS = f"""{_LOGITS_CTE}
SELECT phrase_id, count(*)::INTEGER AS targets, avg(normaliser - logits[next_id + 1]) AS loss,
    (count(*) FILTER (list_position(logits, list_max(logits)) = next_id + 1))::INTEGER AS correct
FROM scored
GROUP BY phrase_id
"""

DECODER_ONE_HOT_LOSS = f"""{_LOGITS_CTE}
SELECT phrase_id, next_id, normaliser - logits[next_id + 1] AS loss,
    normaliser - 0.9 * logits[next_id + 1] - 0.1 * list_avg(logits) AS smoothed_loss
FROM scored JOIN answered USING (phrase_id)
WHERE position = len(prompt)
"""

TOP_VOCABULARY = f"""
SELECT if(token_id < 10000, token, '<UNK>') AS token, if(token_id < 10000, token_id, 1) AS token_id,
    sum(occurrences)::BIGINT AS occurrences
FROM ({VOCABULARY})
GROUP BY 1, 2
"""

DOCUMENT_TOKEN_PAIRS = f"""
SELECT token_id, next_id, count(*) AS occurrences
FROM (
    SELECT token_id, lead(token_id, 1, 0) OVER (PARTITION BY doc_id ORDER BY position) AS next_id
    FROM (SELECT doc_id, position, if(token_id < 10000, token_id, 1) AS token_id FROM ({DOCUMENT_TOKEN_IDS}))
)
GROUP BY ALL
"""

VOCABULARY_TOP_K = TOP_VOCABULARY
