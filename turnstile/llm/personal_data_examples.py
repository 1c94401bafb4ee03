"""A small table of sentences with marked personal data, from which the tagger of ``personal_data`` learns.

All people, addresses and numbers are made up. ``{kind:...}`` marks a span. Sentences without marks show
numbers and names that are no personal data.
"""

EXAMPLES = """
Call me on {phone:555-0142} after six.
My phone number is {phone:(212) 555-0187}, ask for Sam.
You can reach the front desk at {phone:212-555-0164} until noon.
Phone: {phone:415.555.0123}
Mobile {phone:07700 900123} or office {phone:020 7946 0018}.
Please call {phone:1-800-555-0199} for a refund.
Text us at {phone:646 555 0136} to cancel the class.
Tel. {phone:030 23125 014}, Frau Weber
Telefon: {phone:0171 5550123}
Ruf mich unter {phone:0221 4710 155} an.
Handy {phone:0152 28817386} oder abends zu Hause
Mon numéro de téléphone est le {phone:01 99 00 12 34}.
Tél : {phone:06 39 98 45 12}
Appelez le {phone:02.61.91.34.56} avant midi.
Mi teléfono es {phone:612 345 678}, gracias.
Llama al {phone:91 555 01 23} por la tarde.
Tel {phone:(555) 010-9988}
fax {phone:212-555-0110} phone {phone:212-555-0111}
Write to {email:jane.doe at example dot com} please.
Contact {email:max (at) beispiel.example} for details.
my address is {email:lee [at] example.org} thanks
mail me: {email:sam dot hill at example dot org}
E-mail {email:info (at) studio.example}
Schreib an {email:weber at example dot net} bis Montag.
Écrivez à {email:marie (at) exemple.example} avant lundi.
Correo: {email:ana [at] ejemplo.example}
Card number {card:3782 822463 10005} expires soon.
My credit card is {card:4111.1111.1111.1111} and the name is Lee.
Visa card {card:4000/0000/0000/0002}
charge the card {card:378282246310005} again
Kreditkarte {card:3714 496353 98431} bitte belasten
Carte bancaire {card:3782 822463 10005} refusée
Tarjeta {card:3714 496353 98431} caducada
Login from ip {ip:2001:db8:0:1:1:1:1:1} was refused.
The host {ip:2001:db8:85a3:8:0:8:370:7334} did not answer.
IP address: {ip:fe80:0:0:0:202:6:1:8}
We open at 6:30 and close at 22:00 on weekdays.
The class of 2024-05-17 had 18 members and 3 guests.
Order 10023 was paid on 12.03.2025 with 49.90 in cash.
Invoice 2024-000123 holds 4 lines.
The price fell from 1,299.00 to 999.00 in 2023.
Version 2.10.3 fixes 14 bugs, version 3.0 adds none.
ISBN 978-3-16-148410-0 is out of print.
He ran 10 km in 00:43:12 and 5 km in 20:05.
See pages 120-134 and 201-230.
Between 2010 and 2015 sales grew by 12.5 percent.
The parcel 9807915762804490 arrived on Monday.
Ticket 4845168114407329 is closed.
Number 7536784127813050 4845168114407329 in the list
Article 4736962573 is sold out.
Room 204 is on the 2nd floor, next to 206.
token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
commit 9fceb02d0ae598e95dc970b74767f19372d61af8 was reverted
key f3ef4d6b2755a36d7d9c25bd72c4d5f6 and id 550e8400-e29b-41d4-a716-446655440000
Meet me at the gym at noon, at the dot on the map.
The dot com boom ended in 2000.
She looked at him (at last) and smiled.
Am 3.10.1990 um 12:00 Uhr, Zimmer 12, 2. Stock
Les 24 et 25 mars, de 9 h à 17 h 30, salle 8.
El 5 de mayo de 2024 a las 19:45 en la sala 3.
Results: 3:1, 2:2, 0:4 and 1:0.
Ratio 16:9, scale 1:250000, score 21-19 21-17.
a | b | c | 12 | 15 | 18.
$$ the%%% and&&& of*** 12### 99$$$
Total 12 345 678 people live there.
It costs 1 200 000 a year, or 100 000 a month.
The the of and to in a is that it was for on are.
Und der die das in zu den mit von ist nicht ein.
Le la les de des et en un une que qui dans pour.
El la los las de y en que un una por con para.
at at at at at at dot dot dot dot dot
the the the the the the thing thing thing thing thing thing
Lorem at ipsum dolor at sit amet at home.
{email:jane.doe at example dot com} {phone:212-555-0155}
One. Two, three; four: five! Six? Seven (eight) nine.
"""
