"""DuckDB SQL equivalents of the queries in `models` that can be expressed in SQL."""

ASSIGNED_PRESETS = """
WITH layers AS (
    SELECT preset, unnest(layers) AS layer, generate_subscripts(layers, 1) AS layer_no FROM model_presets
), widths AS (
    SELECT preset, layer.kind, layer.units,
           coalesce(lag(if(layer.kind IN ('lstm', 'dense'), layer.units, NULL) IGNORE NULLS)
                    OVER (PARTITION BY preset ORDER BY layer_no), 6) AS width
    FROM layers
), sizes AS (
    SELECT preset, CAST(count(*) AS INTEGER) AS layer_count,
           CAST(sum(CASE kind WHEN 'lstm' THEN 4 * units * (width + units + 1) WHEN 'batch_norm' THEN 4 * width
                              WHEN 'dense' THEN units * (width + 1) ELSE 0 END) AS BIGINT) AS parameter_count
    FROM widths GROUP BY preset
), quoted AS (
    SELECT DISTINCT symbol, symbol NOT IN (SELECT symbol FROM model_presets) AS used_default
    FROM stored_quotes WHERE symbol IS NOT NULL
)
SELECT quoted.symbol, preset, used_default, learning_rate, layer_count, parameter_count
FROM quoted JOIN model_presets ON if(used_default, is_default, model_presets.symbol = quoted.symbol)
JOIN sizes USING (preset)
"""
