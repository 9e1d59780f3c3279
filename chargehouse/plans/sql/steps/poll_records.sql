-- The records of all usable status polls, with their place in the file.
WITH named AS (
    SELECT file_name, body, regexp_extract(file_name, '^[^_]*_([^_]*)_', 1) AS stamp,
           try_strptime(stamp, '%Y%m%d-%H%M%S') AS captured_at
    FROM status_polls
), polls AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.EVSEStatuses[*]') END AS senders
    FROM named
    WHERE strftime(captured_at, '%Y%m%d-%H%M%S') = stamp
), operators AS (
    SELECT file_name, stamp, captured_at,
           unnest(senders) AS sender, generate_subscripts(senders, 1) AS sender_no
    FROM polls
), lists AS (
    SELECT *, coalesce(nullif(json_extract(sender, '$.EVSEStatusRecord[*]'), []), [NULL]) AS records
    FROM operators
), flat AS (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM lists
)
SELECT file_name, sender ->> 'OperatorID' AS operator_id,
       sender ->> 'OperatorName' AS operator_name,
       record ->> 'EvseID' AS evse_id, record ->> 'EVSEStatus' AS evse_status,
       stamp, captured_at, captured_at::DATE AS date,
       row_number() OVER (ORDER BY file_name, sender_no, record_no) AS seq
FROM flat
