-- Every base row with the first match of each side sheet, by one join per sheet.
-- uses: trial_base_rows, trial_side_rows
WITH firsts AS (
  SELECT * FROM trial_side_rows
  QUALIFY row_number() OVER (PARTITION BY source_table, site, sheet, key ORDER BY row_id) = 1),
lists AS (SELECT * FROM firsts WHERE source_table = 'trial_lists'),
interviews AS (
  SELECT * FROM firsts
  WHERE source_table = 'trial_interviews' AND (sheet = 'qualitative' OR sheet = 'qualitative_gc' AND site != 'regional')
  QUALIFY row_number() OVER (PARTITION BY site, key ORDER BY sheet) = 1)
SELECT b.* EXCLUDE (key), flagged.row_id IS NOT NULL AS predicted_as_nsp,
  CASE WHEN gc.row_id IS NOT NULL THEN 'control' WHEN ge3.row_id IS NOT NULL THEN 'whatsapp_message'
    WHEN ge2.row_id IS NOT NULL THEN 'sms_message' WHEN ge1.row_id IS NOT NULL THEN 'phone_call' END AS arm,
  CASE sheet_site WHEN 'pediatric' THEN flagged.estadocita
    WHEN 'referral' THEN if(reminded.row_id IS NULL, controls.estadocita, reminded.estadocita) END AS estado_cita,
  CASE WHEN sheet_site = 'regional' THEN outcome.nsp WHEN estado_cita = 'Atendido' THEN '0'
    WHEN estado_cita = if(sheet_site = 'pediatric', 'No atendido', 'No Atendido') THEN '1' END AS nsp,
  ge1.attempts, ge1.comentario, coalesce(ge2.sent, ge3.sent) AS message_sent,
  i.recorded, i.action_received, i.timing, i.helped, i.obs, i.no_show_reason, i.liked_method,
  coalesce(i.answered > 0 AND NOT isnan(i.answered), false) AS interview_answered
FROM trial_base_rows b
LEFT JOIN lists flagged ON (flagged.site, flagged.sheet, flagged.key) = (b.sheet_site, 'predicted', b.key)
LEFT JOIN lists ge1 ON (ge1.site, ge1.sheet, ge1.key) = (b.sheet_site, 'ge1', b.key)
LEFT JOIN lists ge2 ON (ge2.site, ge2.sheet, ge2.key) = (b.sheet_site, 'ge2', b.key)
LEFT JOIN lists ge3 ON (ge3.site, ge3.sheet, ge3.key) = (b.sheet_site, 'ge3', b.key)
LEFT JOIN lists gc ON (gc.site, gc.sheet, gc.key) = (b.sheet_site, 'gc', b.key)
LEFT JOIN lists outcome ON (outcome.site, outcome.sheet, outcome.key) = (b.sheet_site, 'nsp', b.key)
LEFT JOIN lists reminded ON (reminded.site, reminded.sheet, reminded.key) = (b.sheet_site, 'EstadoCitasGI', b.key)
LEFT JOIN lists controls ON (controls.site, controls.sheet, controls.key) = (b.sheet_site, 'EstadoCitasGC', b.key)
LEFT JOIN interviews i ON (i.site, i.key) = (b.sheet_site, b.key)
