SELECT audit_name, line_id, timestamp, remote_ip, method, status, user_agent, email
FROM audit_targets JOIN recent USING (host, path)
