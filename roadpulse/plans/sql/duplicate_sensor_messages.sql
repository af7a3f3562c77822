-- Payload texts delivered more than once, keyed by MD5 of the exact text.
SELECT md5(payload) AS checksum, count(*) AS copies, min(msg_id) AS first_msg_id,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM sensor_messages
WHERE payload IS NOT NULL AND payload <> ''
GROUP BY 1
HAVING count(*) > 1
