-- uses: facts, batch_outcomes
SELECT facts.* FROM facts JOIN batch_outcomes USING (batch_date) WHERE outcome = 'published'
