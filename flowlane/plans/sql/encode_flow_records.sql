-- Each flow row with its bare binary record; null when any field is null.
SELECT *, unhex((printf('%02x', ((((2 * octet_length(encode(event_type))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(event_type))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(event_type))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(event_type))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(event_type))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(event_type))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(event_type))))
 || (printf('%02x', ((((2 * octet_length(encode(peer_ip_src))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(peer_ip_src))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(peer_ip_src))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(peer_ip_src))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(peer_ip_src))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(peer_ip_src))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(peer_ip_src))))
 || (printf('%02x', ((((2 * octet_length(encode(ip_src))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(ip_src))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(ip_src))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(ip_src))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(ip_src))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(ip_src))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(ip_src))))
 || (printf('%02x', ((((2 * octet_length(encode(ip_dst))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(ip_dst))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(ip_dst))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(ip_dst))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(ip_dst))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(ip_dst))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(ip_dst))))
 || (printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN port_src >= 0 THEN 2 * port_src::HUGEINT ELSE -2 * port_src::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN port_dst >= 0 THEN 2 * port_dst::HUGEINT ELSE -2 * port_dst::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN tcp_flags >= 0 THEN 2 * tcp_flags::HUGEINT ELSE -2 * tcp_flags::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((2 * octet_length(encode(ip_proto))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(ip_proto))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(ip_proto))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(ip_proto))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(ip_proto))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(ip_proto))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(ip_proto))))
 || (printf('%02x', ((((2 * octet_length(encode(timestamp_start))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_start))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_start))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_start))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_start))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_start))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(timestamp_start))))
 || (printf('%02x', ((((2 * octet_length(encode(timestamp_end))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_end))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_end))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_end))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_end))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_end))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(timestamp_end))))
 || (printf('%02x', ((((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(timestamp_arrival))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(timestamp_arrival))))
 || (printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN export_proto_seqno >= 0 THEN 2 * export_proto_seqno::HUGEINT ELSE -2 * export_proto_seqno::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN export_proto_version >= 0 THEN 2 * export_proto_version::HUGEINT ELSE -2 * export_proto_version::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN packets >= 0 THEN 2 * packets::HUGEINT ELSE -2 * packets::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN flows >= 0 THEN 2 * flows::HUGEINT ELSE -2 * flows::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 1) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 128 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 128) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 16384 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 16384) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 2097152 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 2097152) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 268435456 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 268435456) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 34359738368 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 34359738368) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 4398046511104 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 4398046511104 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 4398046511104) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 562949953421312 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 562949953421312 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 562949953421312) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 72057594037927936 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 72057594037927936 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 72057594037927936) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 9223372036854775808 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 9223372036854775808 THEN printf('%02x', ((((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) // 9223372036854775808) % 128 + CASE WHEN ((CASE WHEN bytes >= 0 THEN 2 * bytes::HUGEINT ELSE -2 * bytes::HUGEINT - 1 END)) >= 1180591620717411303424 THEN 128 ELSE 0 END)::INT) ELSE '' END)
 || (printf('%02x', ((((2 * octet_length(encode(writer_id))::HUGEINT)) // 1) % 128 + CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 128 THEN 128 ELSE 0 END)::INT) || CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 128 THEN printf('%02x', ((((2 * octet_length(encode(writer_id))::HUGEINT)) // 128) % 128 + CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 16384 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 16384 THEN printf('%02x', ((((2 * octet_length(encode(writer_id))::HUGEINT)) // 16384) % 128 + CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 2097152 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 2097152 THEN printf('%02x', ((((2 * octet_length(encode(writer_id))::HUGEINT)) // 2097152) % 128 + CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 268435456 THEN 128 ELSE 0 END)::INT) ELSE '' END || CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 268435456 THEN printf('%02x', ((((2 * octet_length(encode(writer_id))::HUGEINT)) // 268435456) % 128 + CASE WHEN ((2 * octet_length(encode(writer_id))::HUGEINT)) >= 34359738368 THEN 128 ELSE 0 END)::INT) ELSE '' END || lower(hex(encode(writer_id))))) AS value
FROM flow_records
