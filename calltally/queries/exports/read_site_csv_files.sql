-- uses: site_records
SELECT r.file_name, r.site_name, r.record_no,
       nullif(r.fields[list_position(h.fields, 'CallRef')], '') AS call_ref,
       nullif(r.fields[list_position(h.fields, 'AgentID')], '') AS agent_id,
       nullif(r.fields[list_position(h.fields, 'CallDate')], '') AS call_date,
       nullif(r.fields[list_position(h.fields, 'StartTime')], '') AS start_time,
       nullif(r.fields[list_position(h.fields, 'DurationSec')], '') AS duration_sec,
       nullif(r.fields[list_position(h.fields, 'Reason')], '') AS reason,
       nullif(r.fields[list_position(h.fields, 'Resolved')], '') AS resolved,
       nullif(r.fields[list_position(h.fields, 'LoadTimestamp')], '') AS load_timestamp
FROM site_records r
JOIN site_records h ON h.file_name = r.file_name AND h.record_no = 0
WHERE r.record_no > 0
  AND list_has_all(
      h.fields, ['CallRef', 'AgentID', 'CallDate', 'StartTime', 'DurationSec', 'Reason', 'Resolved', 'LoadTimestamp']
  )
