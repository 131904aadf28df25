-- uses: facts
SELECT * FROM facts WHERE status = 'COMPLETED'
