-- uses: logged_counts
SELECT coalesce(sum(COLUMNS('^logged_.*')), 0)::BIGINT AS "\0" FROM logged_counts
