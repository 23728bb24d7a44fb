list(struct_pack(line, service, updn, eta_s, msg, dest, is_last) ORDER BY {{board_order}})
