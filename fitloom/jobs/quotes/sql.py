"""DuckDB reference queries for the sliding windows and the pretrained LSTM's forecasts."""

_QUOTES = "SELECT DISTINCT quote_id, company_id, quoted_at, price FROM company_quotes WHERE isfinite(price)"


def _gate_sql(gate_name: str) -> str:
    weights_sql = f"(SELECT weights FROM net_weights WHERE model = 'lstm' AND row_name = '{gate_name}')"
    return f"list_dot_product({weights_sql}, [h, inputs[fed + 1], 1])"


def _lstm_forward_sql(series_sql: str) -> str:
    """Build a query for the final cell state ``c`` and hidden state ``h`` of each ``inputs`` list in ``series_sql``."""
    return f"""
    WITH RECURSIVE run AS (
        SELECT company_id, last_quote_id, inputs, 0 AS fed, 0::DOUBLE AS c, 0::DOUBLE AS h FROM ({series_sql})
        UNION ALL
        SELECT company_id, last_quote_id, inputs, fed + 1, long, tanh(long) / (1 + exp(-{_gate_sql("output")}))
        FROM (
            SELECT *, c / (1 + exp(-{_gate_sql("forget")}))
                + tanh({_gate_sql("candidate")}) / (1 + exp(-{_gate_sql("input")})) AS long
            FROM run WHERE fed < len(inputs)
        )
    )
    SELECT * FROM run WHERE fed = len(inputs)
    """


def _price_series_sql(qualify_condition: str) -> str:
    return f"""
    SELECT company_id, last(quote_id ORDER BY quoted_at, quote_id) AS last_quote_id,
        list(price ORDER BY quoted_at, quote_id) AS inputs
    FROM (SELECT * FROM ({_QUOTES}) QUALIFY {qualify_condition}) GROUP BY company_id
    """


_ORDER_BY_LATEST = "ORDER BY quoted_at DESC, quote_id DESC"
_UTC_DAY = "epoch_us(quoted_at) // 86400000000"
_DAILY_CLOSES = _price_series_sql(
    f"row_number() OVER (PARTITION BY company_id, {_UTC_DAY} {_ORDER_BY_LATEST}) = 1"
)
_LAST_FOUR_QUOTES = _price_series_sql(
    f"row_number() OVER (PARTITION BY company_id {_ORDER_BY_LATEST}) <= 4"
)

SERIES_WINDOWS = f"""
SELECT quote_id, company_id, quoted_at, lag(price, 4) OVER series AS x1, lag(price, 3) OVER series AS x2,
    lag(price, 2) OVER series AS x3, lag(price, 1) OVER series AS x4, price AS label
FROM ({_QUOTES})
WINDOW series AS (PARTITION BY company_id ORDER BY quoted_at, quote_id)
QUALIFY x1 IS NOT NULL
"""

LSTM_PREDICT = f"SELECT company_id, fed AS days, c AS long_memory, h AS prediction FROM ({_lstm_forward_sql(_DAILY_CLOSES)})"

LSTM_FORECAST_STREAM = f"""
SELECT company_id, last_quote_id, inputs[-1] AS last_price, if(fed = 4, h, NULL) AS forecast FROM ({_lstm_forward_sql(_LAST_FOUR_QUOTES)})
"""
