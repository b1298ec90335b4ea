-- The history of the sites that record a status.
-- uses: attendance_history
SELECT * FROM attendance_history WHERE site != 'regional'
