"""DuckDB reference queries for the models' expected training and evaluation data."""

from buslake.analytics.expected_sql import observed_arrival_sql
from buslake.operators.expected_sql import RIDERSHIP, seconds

DAILY_PASSENGERS = f"WITH {RIDERSHIP} FROM daily"

ARRIVAL_EXAMPLES = f"""
    FROM (
        SELECT captured_at, codigo_linha, codigo_parada, prefixo_veiculo,
            min({seconds("captured_at", observed_arrival_sql(1200))}) AS actual_seconds
        FROM arrival_predictions p GROUP BY 1, 2, 3, 4)
    WHERE COLUMNS(*) IS NOT NULL"""
