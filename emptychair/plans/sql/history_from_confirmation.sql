-- The regional hospital's history.
-- uses: attendance_history
SELECT * EXCLUDE (site) FROM attendance_history WHERE site = 'regional'
