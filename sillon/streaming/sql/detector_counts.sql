-- uses: judged_messages
SELECT topic, partition_id, count(*) AS messages_read, count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (reasons <> '') AS alerts_published, max(record_offset) AS last_offset
FROM judged_messages WHERE file_name IS NULL GROUP BY topic, partition_id
