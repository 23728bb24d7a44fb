WITH {{records}}
SELECT line, service, updn, eta_s, msg, dest, is_last FROM records
