-- Each contact-centre record once.
SELECT DISTINCT * FROM agent_activity
