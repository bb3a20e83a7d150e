SELECT * FROM ${landed_answers}
