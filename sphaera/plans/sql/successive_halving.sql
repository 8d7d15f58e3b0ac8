WITH cur AS {{current_trials}}, ep AS {{unique_epochs}},
t AS (
  SELECT c.trial_id, c.study_id, c.trial_number,
    CASE WHEN u < 0.4 THEN 0 WHEN u < 0.7 THEN 1 ELSE 2 END AS bracket
  FROM (SELECT *, ('0x' || substr(md5('bracket:' || CAST(trial_number AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u FROM cur) c
  JOIN studies s USING (study_id) WHERE s.kind = 'tuning'
),
p1 AS (SELECT t.*, 25 AS step, e.val_loss AS value FROM t JOIN ep e ON e.trial_id = t.trial_id AND e.epoch = 26 WHERE t.bracket = 0),
d1 AS (
  SELECT *, row_number() OVER (PARTITION BY study_id, bracket ORDER BY (CAST(value AS VARCHAR) ILIKE '%nan%'), value, trial_number) AS rank,
    count(*) OVER (PARTITION BY study_id, bracket) AS n_participants FROM p1
),
k1 AS (SELECT *, CASE WHEN rank <= greatest(1, n_participants // 2) AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%') THEN 'keep' ELSE 'prune' END AS decision FROM d1),
p2 AS (
  SELECT t.*, 50 AS step, e.val_loss AS value FROM t JOIN ep e ON e.trial_id = t.trial_id AND e.epoch = 51
  WHERE t.bracket = 1 OR (t.bracket = 0 AND t.trial_id IN (SELECT trial_id FROM k1 WHERE decision = 'keep'))
),
d2 AS (
  SELECT *, row_number() OVER (PARTITION BY study_id, bracket ORDER BY (CAST(value AS VARCHAR) ILIKE '%nan%'), value, trial_number) AS rank,
    count(*) OVER (PARTITION BY study_id, bracket) AS n_participants FROM p2
),
k2 AS (SELECT *, CASE WHEN rank <= greatest(1, n_participants // 2) AND NOT (CAST(value AS VARCHAR) ILIKE '%nan%') THEN 'keep' ELSE 'prune' END AS decision FROM d2)
SELECT study_id, trial_number, bracket, step, value, CAST(rank AS INTEGER) AS rank, n_participants, decision FROM k1
UNION ALL
SELECT study_id, trial_number, bracket, step, value, CAST(rank AS INTEGER) AS rank, n_participants, decision FROM k2
