-- uses: basket_sightings
select * from basket_sightings anti join raw_listings using (snapshot_timestamp, auction_id)
