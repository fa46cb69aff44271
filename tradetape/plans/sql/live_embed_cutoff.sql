SELECT message_id, ingest_seq, embed_pos FROM ({{live_verdicts}}) WHERE verdict = 'cut_off'
