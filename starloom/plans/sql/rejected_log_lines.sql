SELECT file_path, line,
       CASE WHEN line ~ '^\s*$' THEN 'blank'
            WHEN all_fit IS NULL THEN 'not_a_json_object'
            ELSE concat_ws(',',
                CASE WHEN 'itemInSession' IN misfits THEN 'bad_item_in_session' END,
                CASE WHEN 'length' IN misfits THEN 'bad_length' END,
                CASE WHEN 'registration' IN misfits THEN 'bad_registration' END,
                CASE WHEN 'sessionId' IN misfits THEN 'bad_session_id' END,
                CASE WHEN 'status' IN misfits THEN 'bad_status' END,
                CASE WHEN 'ts' IN misfits THEN 'bad_ts' END,
                CASE WHEN 'userId' IN misfits THEN 'bad_user_id' END)
       END AS reason
FROM log_lines LEFT JOIN (SELECT * FROM json_numbers WHERE source = 'log') USING (record_no)
WHERE all_fit IS NOT TRUE
