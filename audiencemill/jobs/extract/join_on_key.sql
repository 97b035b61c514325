SELECT m.mail_id, m.request_id, m.id, m.email, m.sent_at, m.responded, o.reason, o.opted_out_at
FROM campaign_mails m JOIN opt_outs o ON m.email = o.email
