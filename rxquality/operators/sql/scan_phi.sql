-- Identifier-pattern screen of each logged response.
WITH {{phi}}
SELECT audit_id, len(phi_issues) = 0 AS phi_pass, phi_issues FROM phi
