-- Each arm's no-show rate against the control arm's.
-- uses: trial_dataset
WITH arms AS (
  SELECT site, arm, count(*) AS n_appointments, count(*) FILTER (predicted_as_nsp) AS n_predicted,
    count(*) FILTER (message_sent) AS n_sent, count(*) FILTER (interview_answered) AS n_interviewed,
    count(nsp) AS n_known, count(*) FILTER (nsp) AS n_no_shows, avg(nsp::INT) AS no_show_rate
  FROM trial_dataset WHERE arm IS NOT NULL GROUP BY ALL)
SELECT a.*, a.no_show_rate - c.no_show_rate AS rate_difference, a.no_show_rate / nullif(c.no_show_rate, 0) AS risk_ratio
FROM arms a LEFT JOIN arms c ON c.site = a.site AND c.arm = 'control'
