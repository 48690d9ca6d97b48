SELECT * FROM questions WHERE question IS NOT NULL AND answer IS NOT NULL
