-- ZIPs matched to top metros on metro-area title stem and state.
SELECT zip, state, cbsa_title, metro, metro_state, size_rank FROM metro_matches
