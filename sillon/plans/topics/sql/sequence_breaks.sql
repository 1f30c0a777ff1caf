-- uses: decoded_sensor_messages
SELECT *, CASE sign(sequence_no - previous_sequence) WHEN 1 THEN 'gap' WHEN 0 THEN 'repeat' ELSE 'backward' END
              AS break_kind,
       greatest(sequence_no - previous_sequence - 1, 0) AS skipped_numbers
FROM (
    SELECT partition_id, record_offset, sequence_no,
           lag(sequence_no) OVER (PARTITION BY partition_id ORDER BY record_offset) AS previous_sequence
    FROM decoded_sensor_messages WHERE sequence_no IS NOT NULL
)
WHERE sequence_no <> previous_sequence + 1
