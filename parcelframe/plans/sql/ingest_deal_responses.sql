-- uses: response_items
SELECT * FROM response_items
