"""DuckDB reference queries for session histories, prompts and dry-run replies."""

SESSION_STORE_MERGE = """
SELECT session_id, turn, message_id, role, text, sent_at FROM chat_messages
QUALIFY row_number() OVER (PARTITION BY session_id, turn ORDER BY message_id DESC) = 1
"""

_MESSAGES = f"(SELECT session_id, turn, role, coalesce(text, '') AS text FROM ({SESSION_STORE_MERGE}))"
_HISTORY_WINDOW = "earlier AS (PARTITION BY session_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_DEFAULT_SYSTEM_PROMPT = "'You are a helpful AI assistant.'"

SESSION_HISTORY = f"""
SELECT session_id, turn, role, (count(*) OVER earlier)::INTEGER AS n_earlier,
    coalesce(list(struct_pack(role, text)) OVER earlier, []) AS history
FROM {_MESSAGES} WINDOW {_HISTORY_WINDOW}
"""

SESSION_HISTORY_STREAM = f"""
SELECT session_id, count(*)::INTEGER AS n_messages, max(turn) AS last_turn,
    list(struct_pack(role, text) ORDER BY turn) AS history
FROM {_MESSAGES} GROUP BY session_id
"""

SESSION_EXPIRY_STREAM = """
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY session_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM chat_messages)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY sent_at) AS visit FROM marked
), edited AS (
    SELECT *, message_id = max(message_id) OVER (PARTITION BY session_id, visit, turn) AS is_current FROM numbered
)
SELECT session_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*)::INTEGER AS n_messages,
    (count(*) FILTER (received_at > sent_at + INTERVAL 30 MINUTE))::INTEGER AS n_late,
    (SELECT max(sent_at) FROM chat_messages) > max(sent_at) + INTERVAL 30 MINUTE AS expired,
    list(struct_pack(turn, role, text := coalesce(text, '')) ORDER BY turn) FILTER (is_current) AS history
FROM edited GROUP BY session_id, visit
"""

# No message is late when the input is read in a single micro-batch.
IDLE_SESSIONS_STREAM = f"""
SELECT *, epoch_ms(last_sent_at) + (120 + 1440) * 60000 < epoch_ms(max(last_sent_at) OVER ()) AS is_expired,
    0::BIGINT AS n_late
FROM ({SESSION_HISTORY_STREAM})
    JOIN (SELECT session_id, max(sent_at) AS last_sent_at FROM chat_messages GROUP BY session_id) USING (session_id)
"""

ASSEMBLE_PROMPTS = f"""
SELECT session_id, asked.turn, (1 + count(*) FILTER (said.role <> 'system'))::INTEGER AS n_messages,
    'system: ' || coalesce(arg_max(said.text, said.turn) FILTER (said.role = 'system'), {_DEFAULT_SYSTEM_PROMPT}) || chr(10)
        || string_agg(said.role || ': ' || said.text, chr(10) ORDER BY said.turn)
            FILTER (said.role <> 'system') AS prompt
FROM {_MESSAGES} AS asked JOIN {_MESSAGES} AS said USING (session_id)
WHERE asked.role = 'human' AND said.turn <= asked.turn
GROUP BY session_id, asked.turn
"""

ASSEMBLE_PROMPTS_STREAM = ASSEMBLE_PROMPTS

CHAT_AGENT_JOB = f"""
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT session_id, turn, text AS input, row_number() OVER (PARTITION BY session_id ORDER BY turn) AS number
    FROM {_MESSAGES} WHERE role = 'human'
), sizes AS (
    SELECT session_id, number, length({_DEFAULT_SYSTEM_PROMPT}) + length(input) AS size FROM inputs WHERE number = 1
    UNION ALL
    SELECT inputs.session_id, inputs.number, size + length(2 * sizes.number || ':' || size) + length(input)
    FROM sizes JOIN inputs ON inputs.session_id = sizes.session_id AND inputs.number = sizes.number + 1
)
SELECT session_id, turn, input, 2 * number || ':' || size AS reply FROM inputs JOIN sizes USING (session_id, number)
"""
