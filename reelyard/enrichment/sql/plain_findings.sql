-- uses: address_findings
SELECT * FROM address_findings WHERE kind = 'plain'
