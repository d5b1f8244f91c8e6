SELECT * FROM newest_cards
