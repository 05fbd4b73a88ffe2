SELECT cutoff_day,
       (SELECT count(*) FROM export_runs WHERE started_at::DATE - 1 = cutoff_day) AS runs,
       (SELECT count(*) FROM export_runs WHERE started_at::DATE - 1 = cutoff_day AND exit_code = 0)
           AS committed_runs,
       (SELECT count(*) FROM message_journal WHERE batch_cutoff::DATE = cutoff_day) AS messages,
       (SELECT count(*) FROM archive WHERE named_cutoff::DATE = cutoff_day) AS files,
       (SELECT count(*) FROM archive
        WHERE named_cutoff::DATE = cutoff_day
          AND file_status IN ('absent', 'zero_length', 'malformed'))
           AS unreadable_files,
       (SELECT count(*) FROM operations JOIN archive USING (file_name)
        WHERE named_cutoff::DATE = cutoff_day) AS operations
FROM (
    SELECT unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE,
           INTERVAL 1 DAY))::DATE
           - 1 AS cutoff_day
    FROM export_runs
)
