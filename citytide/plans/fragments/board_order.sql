subway_id NULLS LAST, updn_line NULLS LAST, eta_s NULLS LAST, service, msg, dest, is_last
