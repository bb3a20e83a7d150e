SELECT * FROM ${parsed_entries}
WHERE resource.type = 'cloud_run_revision' AND contains(text_payload, '[LOG_DE_START]')
