SELECT request_id, reasons, body FROM judged_requests WHERE reasons != ''
