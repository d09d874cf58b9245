-- The distinct stop-list lines, exactly as stored.
SELECT DISTINCT word FROM stop_words
