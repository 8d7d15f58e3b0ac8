-- u(tag, k): leading 8 hex digits of md5(tag:k) over 2^32; every tuning study gets keys 0 to 23.
WITH keys AS (SELECT CAST(k AS BIGINT) AS k FROM range(24) t(k)),
draws AS (
  SELECT k, tag, ('0x' || substr(md5(tag || ':' || CAST(k AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0::DOUBLE AS u
  FROM keys, (VALUES ('lr'), ('batch_size'), ('weight_decay'), ('hidden_layers'), ('hidden_units'), ('width_type'), ('drop_out')) t(tag)
),
wide AS (PIVOT draws ON tag IN ('lr', 'batch_size', 'weight_decay', 'hidden_layers', 'hidden_units', 'width_type', 'drop_out') USING max(u) GROUP BY k)
SELECT s.study_id, k AS candidate,
  pow(10, -5 + 3 * lr) AS lr,
  CAST([64, 128, 256, 512][1 + CAST(floor(4 * batch_size) AS INTEGER)] AS INTEGER) AS batch_size,
  pow(10, -6 + 3 * weight_decay) AS weight_decay,
  CAST(1 + floor(10 * hidden_layers) AS INTEGER) AS hidden_layers,
  CAST(32 + floor(993 * hidden_units) AS INTEGER) AS hidden_units,
  ['constant', 'downward', 'upward'][1 + CAST(floor(3 * width_type) AS INTEGER)] AS width_type,
  drop_out / 2 AS drop_out
FROM wide, (SELECT DISTINCT study_id FROM studies WHERE kind = 'tuning') s
